SELECT row_id, split, survived,
       if(isnan(COLUMNS(* EXCLUDE (row_id, split, survived))), NULL, COLUMNS(* EXCLUDE (row_id, split, survived)))
FROM (
    SELECT row_id, split, survived, pclass, age, sibsp, parch, fare, ticket_count,
           sex_male, title_mr, deck_b, deck_g, dest_montreal
    FROM feature_rows
)
