SELECT item_id, star,
    if(list_contains(levels, 6), 6, 0) AS r6,
    if(list_contains(levels, 7), 7, 0) AS r7,
    if(list_contains(levels, 8), 8, 0) AS r8,
    if(list_contains(levels, 9), 9, 0) AS r9,
    rating
FROM segments
