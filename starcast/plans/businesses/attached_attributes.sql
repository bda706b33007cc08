-- The core attributes beside the business in the same position.
SELECT business_id, stars, alcohol, bikeparking, businessacceptscreditcards, goodforkids, hastv, outdoorseating,
       parking_lot, parking_street, restaurantsdelivery, restaurantspricerange, restaurantsreservations,
       restaurantstakeout, wifi
FROM (SELECT business_id, stars, row_number() OVER (ORDER BY row_id) AS place FROM business_train)
JOIN (SELECT *, row_number() OVER (ORDER BY row_id) AS place FROM attributes_train) USING (place)
