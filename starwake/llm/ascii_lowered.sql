-- The text of the enclosing query's row with A to Z in lower case, and null as empty.
SELECT translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
