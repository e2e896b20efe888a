WITH flagged AS (
    SELECT s.*, if(impression = last_reference, 1, 0) AS is_last, (b.item_id IS NOT NULL)::INT AS clickouted
    FROM slots s LEFT JOIN baskets b ON (b.is_train, b.session_id, b.item_id) = (s.is_train, s.session_id, impression)
)
SELECT is_train, session_id, timestamp, step, position, impression,
    clickouted,
    lead(clickouted, 2, 0) OVER w AS clickouted_up2,
    lead(clickouted, 1, 0) OVER w AS clickouted_up1,
    lag(clickouted, 1, 0) OVER w AS clickouted_u1,
    lag(clickouted, 2, 0) OVER w AS clickouted_u2,
    lag(clickouted, 3, 0) OVER w AS clickouted_u3,
    lag(clickouted, 4, 0) OVER w AS clickouted_u4,
    lag(clickouted, 5, 0) OVER w AS clickouted_u5,
    (sum(clickouted) OVER (w ROWS BETWEEN 5 PRECEDING AND 2 FOLLOWING) - clickouted)::INT AS clickouted_sum,
    is_last,
    lead(is_last, 2, 0) OVER w AS is_last_up2,
    lead(is_last, 1, 0) OVER w AS is_last_up1,
    lag(is_last, 1, 0) OVER w AS is_last_u1,
    lag(is_last, 2, 0) OVER w AS is_last_u2,
    lag(is_last, 3, 0) OVER w AS is_last_u3,
    lag(is_last, 4, 0) OVER w AS is_last_u4,
    lag(is_last, 5, 0) OVER w AS is_last_u5,
    (sum(is_last) OVER (w ROWS BETWEEN 5 PRECEDING AND 2 FOLLOWING) - is_last)::INT AS is_last_sum
FROM flagged WINDOW w AS (PARTITION BY list_id ORDER BY position)
