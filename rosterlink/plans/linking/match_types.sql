SELECT * FROM (VALUES
    (100, 'Perfect match'), (90, 'Perfect last name match'), (85, 'Perfect first name match'),
    (80, 'Strong match'), (70, 'Good match'), (60, 'Partial match'), (50, 'Weak match')
) AS tiers(match_score, match_type)
