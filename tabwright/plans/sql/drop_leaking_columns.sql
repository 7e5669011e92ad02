SELECT * EXCLUDE (boat, body) REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
FROM passengers
