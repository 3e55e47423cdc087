-- An expression over the column text of the enclosing query.
list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda word: lower(word)))
