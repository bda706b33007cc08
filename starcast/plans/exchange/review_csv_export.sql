-- The rated reviews as they survive CSV, where an empty string and NA both mean null.
SELECT row_id,
       row_number() OVER (ORDER BY row_id) AS row_no,
       nullif(nullif(review_id, ''), 'NA') AS review_id,
       nullif(nullif(business_id, ''), 'NA') AS business_id,
       nullif(nullif(user_id, ''), 'NA') AS user_id,
       stars,
       review_date,
       nullif(nullif(text, ''), 'NA') AS text,
       cool,
       useful,
       funny
FROM review_train
