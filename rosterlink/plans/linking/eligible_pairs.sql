-- The pairs among which students pick. Other ways of linking put their own in this place.
-- uses: scored_pairs
SELECT * FROM scored_pairs
