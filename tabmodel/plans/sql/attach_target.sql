-- Rows to score joined with the one label each received.
SELECT s.*, l.target FROM score_accounts s JOIN (SELECT DISTINCT obs_id, target FROM label_feed) l ON s.obs_id = l.obs_id
