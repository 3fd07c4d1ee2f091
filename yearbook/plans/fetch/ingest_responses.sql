-- uses: catalogued_values
SELECT * FROM catalogued_values WHERE dataset IN ('wb_main', 'wb_extended', 'who') AND year BETWEEN 1960 AND 2025
