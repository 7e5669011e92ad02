SELECT row_id, survived, pclass, if(isnan(age), NULL, age) AS age, sibsp, parch,
       if(isnan(fare), NULL, fare) AS fare, if(isnan(body), NULL, body) AS body
FROM passengers
