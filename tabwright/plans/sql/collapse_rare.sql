SELECT row_id, split,
       CASE WHEN home_dest IN ('New York, NY', 'London', 'Paris, France', 'Montreal, PQ', 'Unknown')
            THEN home_dest ELSE 'Other' END AS home_dest
FROM split_passengers
