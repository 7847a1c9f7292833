-- Roster entries whose INN has a character other than white space.
SELECT line_no, ref, inn FROM roster WHERE regexp_matches(inn, '\S')
