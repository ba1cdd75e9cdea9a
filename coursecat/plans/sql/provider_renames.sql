-- Provider uens seen under two or more names, with the newest name.
SELECT training_partner_uen, list_sort(list_distinct(list(training_partner_name))) AS names,
  arg_min(training_partner_name, (epoch_us(_accessed_at) * -1, training_partner_name)) AS latest_name
FROM courses WHERE training_partner_uen IS NOT NULL AND training_partner_name IS NOT NULL
GROUP BY training_partner_uen
HAVING count(DISTINCT training_partner_name) >= 2
