WITH scoped AS (SELECT 0 AS scope, * FROM ${located_pings})
SELECT * EXCLUDE (scope) FROM ${scoped_visits}
