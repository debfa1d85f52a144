-- The share of the words of "sought" among those of "searched"; null if there are none
len(list_intersect(
    regexp_extract_all(sought, '[A-Za-z0-9]+'), regexp_extract_all(coalesce(searched, ''), '[A-Za-z0-9]+')
)) / nullif(list_unique(regexp_extract_all(sought, '[A-Za-z0-9]+')), 0)
