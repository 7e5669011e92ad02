SELECT * REPLACE (
    if(isnan(age), NULL, age) AS age,
    if(isnan(fare), NULL, fare) AS fare,
    if(isnan(body), NULL, body) AS body
) FROM passengers
