WITH $refreshed_mart
SELECT * FROM refreshed_mart
