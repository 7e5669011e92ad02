WITH feed AS (
    SELECT DISTINCT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
           make_timestamp(epoch_us(coalesce(boarded_at, sent_at)))::date AS day
    FROM boardings
), train AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
    WHERE split = 'train'
), arrived AS (
    SELECT day, feature, value
    FROM (SELECT day, COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::double FROM feed)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (pclass, age, sibsp, parch, fare))
), learned AS (
    SELECT feature, value
    FROM (SELECT COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::double FROM train)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (pclass, age, sibsp, parch, fare))
), baseline AS (
    SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_std FROM learned GROUP BY feature
)
SELECT day, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       max(value) AS max, train_mean, train_std
FROM arrived LEFT JOIN baseline USING (feature)
GROUP BY day, feature, train_mean, train_std
