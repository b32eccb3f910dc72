-- The staged rows, with the raw cell and the month index that other definitions need.
SELECT * RENAME (time_slot_id AS period)
FROM {{classified_observations}}
WHERE outcome IN ('kept', 'unreadable')
