-- Each match's first valid fetch.
SELECT * FROM {{match_copies}} WHERE copy = 1
