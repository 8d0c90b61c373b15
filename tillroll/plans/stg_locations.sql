-- Staging view of locations.
SELECT city, country, population, avg_income, latitude, longitude FROM locations
