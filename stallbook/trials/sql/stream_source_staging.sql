WITH $staged
SELECT DISTINCT * FROM staged
