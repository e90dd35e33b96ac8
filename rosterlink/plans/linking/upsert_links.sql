-- uses: write_links
SELECT *, if(registry_id IN (SELECT registry_id FROM registry_records), 'replaced', 'inserted')
    AS merge_action
FROM write_links
UNION ALL
SELECT *, 'kept' FROM registry_records ANTI JOIN write_links USING (registry_id)
