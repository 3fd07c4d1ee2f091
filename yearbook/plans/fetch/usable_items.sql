-- The items that have both a year and a finite number.
-- uses: response_items
SELECT * FROM response_items WHERE year IS NOT NULL AND value IS NOT NULL
