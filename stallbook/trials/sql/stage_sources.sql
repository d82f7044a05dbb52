WITH $staged
SELECT * FROM staged
