-- Rows, NULLs, blanks and exact distinct values per column of the ten raw tables.
SELECT 'courses' AS table_name, 'course_uuid' AS column_name, count(*) AS row_count,
  count(*) - count(course_uuid) AS null_count, count(*) FILTER (WHERE course_uuid = '') AS blank_count,
  count(DISTINCT course_uuid) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_created_date' AS column_name, count(*) AS row_count,
  count(*) - count(course_created_date) AS null_count, count(*) FILTER (WHERE course_created_date = '') AS blank_count,
  count(DISTINCT course_created_date) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_nearest_start_date' AS column_name, count(*) AS row_count,
  count(*) - count(course_nearest_start_date) AS null_count, count(*) FILTER (WHERE course_nearest_start_date = '') AS blank_count,
  count(DISTINCT course_nearest_start_date) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_funding_method' AS column_name, count(*) AS row_count,
  count(*) - count(course_funding_method) AS null_count, count(*) FILTER (WHERE course_funding_method = '') AS blank_count,
  count(DISTINCT course_funding_method) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'quality_count_respondents' AS column_name, count(*) AS row_count,
  count(*) - count(quality_count_respondents) AS null_count, count(*) FILTER (WHERE quality_count_respondents = '') AS blank_count,
  count(DISTINCT quality_count_respondents) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'quality_rating_out_of_5' AS column_name, count(*) AS row_count,
  count(*) - count(quality_rating_out_of_5) AS null_count, count(*) FILTER (WHERE quality_rating_out_of_5 = '') AS blank_count,
  count(DISTINCT quality_rating_out_of_5) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_title' AS column_name, count(*) AS row_count,
  count(*) - count(course_title) AS null_count, count(*) FILTER (WHERE course_title = '') AS blank_count,
  count(DISTINCT course_title) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_duration' AS column_name, count(*) AS row_count,
  count(*) - count(course_duration) AS null_count, count(*) FILTER (WHERE course_duration = '') AS blank_count,
  count(DISTINCT course_duration) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_fees' AS column_name, count(*) AS row_count,
  count(*) - count(course_fees) AS null_count, 0 AS blank_count,
  count(DISTINCT course_fees) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'training_partner_name' AS column_name, count(*) AS row_count,
  count(*) - count(training_partner_name) AS null_count, count(*) FILTER (WHERE training_partner_name = '') AS blank_count,
  count(DISTINCT training_partner_name) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'training_partner_uen' AS column_name, count(*) AS row_count,
  count(*) - count(training_partner_uen) AS null_count, count(*) FILTER (WHERE training_partner_uen = '') AS blank_count,
  count(DISTINCT training_partner_uen) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'training_partner_course_reference' AS column_name, count(*) AS row_count,
  count(*) - count(training_partner_course_reference) AS null_count, count(*) FILTER (WHERE training_partner_course_reference = '') AS blank_count,
  count(DISTINCT training_partner_course_reference) AS distinct_count FROM courses
UNION ALL
SELECT 'training_areas' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM training_areas
UNION ALL
SELECT 'training_areas' AS table_name, 'area_of_training_id' AS column_name, count(*) AS row_count,
  count(*) - count(area_of_training_id) AS null_count, count(*) FILTER (WHERE area_of_training_id = '') AS blank_count,
  count(DISTINCT area_of_training_id) AS distinct_count FROM training_areas
UNION ALL
SELECT 'training_areas' AS table_name, 'area_of_training_text' AS column_name, count(*) AS row_count,
  count(*) - count(area_of_training_text) AS null_count, count(*) FILTER (WHERE area_of_training_text = '') AS blank_count,
  count(DISTINCT area_of_training_text) AS distinct_count FROM training_areas
UNION ALL
SELECT 'languages' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM languages
UNION ALL
SELECT 'languages' AS table_name, 'language_of_instruction' AS column_name, count(*) AS row_count,
  count(*) - count(language_of_instruction) AS null_count, count(*) FILTER (WHERE language_of_instruction = '') AS blank_count,
  count(DISTINCT language_of_instruction) AS distinct_count FROM languages
UNION ALL
SELECT 'featured_initiatives' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM featured_initiatives
UNION ALL
SELECT 'featured_initiatives' AS table_name, 'featured_initiatives_tag' AS column_name, count(*) AS row_count,
  count(*) - count(featured_initiatives_tag) AS null_count, count(*) FILTER (WHERE featured_initiatives_tag = '') AS blank_count,
  count(DISTINCT featured_initiatives_tag) AS distinct_count FROM featured_initiatives
UNION ALL
SELECT 'scheme_initiatives' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM scheme_initiatives
UNION ALL
SELECT 'scheme_initiatives' AS table_name, 'scheme_initiatives_tag' AS column_name, count(*) AS row_count,
  count(*) - count(scheme_initiatives_tag) AS null_count, count(*) FILTER (WHERE scheme_initiatives_tag = '') AS blank_count,
  count(DISTINCT scheme_initiatives_tag) AS distinct_count FROM scheme_initiatives
UNION ALL
SELECT 'course_details' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'course_title' AS column_name, count(*) AS row_count,
  count(*) - count(course_title) AS null_count, count(*) FILTER (WHERE course_title = '') AS blank_count,
  count(DISTINCT course_title) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'course_objective' AS column_name, count(*) AS row_count,
  count(*) - count(course_objective) AS null_count, count(*) FILTER (WHERE course_objective = '') AS blank_count,
  count(DISTINCT course_objective) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'course_content' AS column_name, count(*) AS row_count,
  count(*) - count(course_content) AS null_count, count(*) FILTER (WHERE course_content = '') AS blank_count,
  count(DISTINCT course_content) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'entry_requirement' AS column_name, count(*) AS row_count,
  count(*) - count(entry_requirement) AS null_count, count(*) FILTER (WHERE entry_requirement = '') AS blank_count,
  count(DISTINCT entry_requirement) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'training_days' AS column_name, count(*) AS row_count,
  count(*) - count(training_days) AS null_count, count(*) FILTER (WHERE training_days = '') AS blank_count,
  count(DISTINCT training_days) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'training_duration_hours' AS column_name, count(*) AS row_count,
  count(*) - count(training_duration_hours) AS null_count, count(*) FILTER (WHERE training_duration_hours = '') AS blank_count,
  count(DISTINCT training_duration_hours) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'count_attendees' AS column_name, count(*) AS row_count,
  count(*) - count(count_attendees) AS null_count, 0 AS blank_count,
  count(DISTINCT count_attendees) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'qualification_attained_id' AS column_name, count(*) AS row_count,
  count(*) - count(qualification_attained_id) AS null_count, count(*) FILTER (WHERE qualification_attained_id = '') AS blank_count,
  count(DISTINCT qualification_attained_id) AS distinct_count FROM course_details
UNION ALL
SELECT 'course_details' AS table_name, 'qualification_attained_name' AS column_name, count(*) AS row_count,
  count(*) - count(qualification_attained_name) AS null_count, count(*) FILTER (WHERE qualification_attained_name = '') AS blank_count,
  count(DISTINCT qualification_attained_name) AS distinct_count FROM course_details
UNION ALL
SELECT 'mode_of_trainings' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM mode_of_trainings
UNION ALL
SELECT 'mode_of_trainings' AS table_name, 'mode_of_training_description' AS column_name, count(*) AS row_count,
  count(*) - count(mode_of_training_description) AS null_count, count(*) FILTER (WHERE mode_of_training_description = '') AS blank_count,
  count(DISTINCT mode_of_training_description) AS distinct_count FROM mode_of_trainings
UNION ALL
SELECT 'job_roles' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM job_roles
UNION ALL
SELECT 'job_roles' AS table_name, 'job_role' AS column_name, count(*) AS row_count,
  count(*) - count(job_role) AS null_count, count(*) FILTER (WHERE job_role = '') AS blank_count,
  count(DISTINCT job_role) AS distinct_count FROM job_roles
UNION ALL
SELECT 'course_runs' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'course_run_id' AS column_name, count(*) AS row_count,
  count(*) - count(course_run_id) AS null_count, count(*) FILTER (WHERE course_run_id = '') AS blank_count,
  count(DISTINCT course_run_id) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'course_run_start_date' AS column_name, count(*) AS row_count,
  count(*) - count(course_run_start_date) AS null_count, count(*) FILTER (WHERE course_run_start_date = '') AS blank_count,
  count(DISTINCT course_run_start_date) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'course_run_end_date' AS column_name, count(*) AS row_count,
  count(*) - count(course_run_end_date) AS null_count, count(*) FILTER (WHERE course_run_end_date = '') AS blank_count,
  count(DISTINCT course_run_end_date) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'registration_start_date' AS column_name, count(*) AS row_count,
  count(*) - count(registration_start_date) AS null_count, count(*) FILTER (WHERE registration_start_date = '') AS blank_count,
  count(DISTINCT registration_start_date) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'registration_end_date' AS column_name, count(*) AS row_count,
  count(*) - count(registration_end_date) AS null_count, count(*) FILTER (WHERE registration_end_date = '') AS blank_count,
  count(DISTINCT registration_end_date) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'course_run_training_mode' AS column_name, count(*) AS row_count,
  count(*) - count(course_run_training_mode) AS null_count, count(*) FILTER (WHERE course_run_training_mode = '') AS blank_count,
  count(DISTINCT course_run_training_mode) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'course_intake_size' AS column_name, count(*) AS row_count,
  count(*) - count(course_intake_size) AS null_count, 0 AS blank_count,
  count(DISTINCT course_intake_size) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_block' AS column_name, count(*) AS row_count,
  count(*) - count(address_block) AS null_count, count(*) FILTER (WHERE address_block = '') AS blank_count,
  count(DISTINCT address_block) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_street' AS column_name, count(*) AS row_count,
  count(*) - count(address_street) AS null_count, count(*) FILTER (WHERE address_street = '') AS blank_count,
  count(DISTINCT address_street) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_floor' AS column_name, count(*) AS row_count,
  count(*) - count(address_floor) AS null_count, count(*) FILTER (WHERE address_floor = '') AS blank_count,
  count(DISTINCT address_floor) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_unit' AS column_name, count(*) AS row_count,
  count(*) - count(address_unit) AS null_count, count(*) FILTER (WHERE address_unit = '') AS blank_count,
  count(DISTINCT address_unit) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_building' AS column_name, count(*) AS row_count,
  count(*) - count(address_building) AS null_count, count(*) FILTER (WHERE address_building = '') AS blank_count,
  count(DISTINCT address_building) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_postal_code' AS column_name, count(*) AS row_count,
  count(*) - count(address_postal_code) AS null_count, count(*) FILTER (WHERE address_postal_code = '') AS blank_count,
  count(DISTINCT address_postal_code) AS distinct_count FROM course_runs
UNION ALL
SELECT 'course_runs' AS table_name, 'address_room' AS column_name, count(*) AS row_count,
  count(*) - count(address_room) AS null_count, count(*) FILTER (WHERE address_room = '') AS blank_count,
  count(DISTINCT address_room) AS distinct_count FROM course_runs
UNION ALL
SELECT 'trainers' AS table_name, 'course_reference_number' AS column_name, count(*) AS row_count,
  count(*) - count(course_reference_number) AS null_count, count(*) FILTER (WHERE course_reference_number = '') AS blank_count,
  count(DISTINCT course_reference_number) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'course_run_id' AS column_name, count(*) AS row_count,
  count(*) - count(course_run_id) AS null_count, count(*) FILTER (WHERE course_run_id = '') AS blank_count,
  count(DISTINCT course_run_id) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_id' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_id) AS null_count, count(*) FILTER (WHERE trainer_id = '') AS blank_count,
  count(DISTINCT trainer_id) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_id_number' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_id_number) AS null_count, count(*) FILTER (WHERE trainer_id_number = '') AS blank_count,
  count(DISTINCT trainer_id_number) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_id_type_code' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_id_type_code) AS null_count, count(*) FILTER (WHERE trainer_id_type_code = '') AS blank_count,
  count(DISTINCT trainer_id_type_code) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_uuid' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_uuid) AS null_count, count(*) FILTER (WHERE trainer_uuid = '') AS blank_count,
  count(DISTINCT trainer_uuid) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_name' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_name) AS null_count, count(*) FILTER (WHERE trainer_name = '') AS blank_count,
  count(DISTINCT trainer_name) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_email' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_email) AS null_count, count(*) FILTER (WHERE trainer_email = '') AS blank_count,
  count(DISTINCT trainer_email) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_practice_area' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_practice_area) AS null_count, count(*) FILTER (WHERE trainer_practice_area = '') AS blank_count,
  count(DISTINCT trainer_practice_area) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_qualification_level' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_qualification_level) AS null_count, count(*) FILTER (WHERE trainer_qualification_level = '') AS blank_count,
  count(DISTINCT trainer_qualification_level) AS distinct_count FROM trainers
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_experience' AS column_name, count(*) AS row_count,
  count(*) - count(trainer_experience) AS null_count, count(*) FILTER (WHERE trainer_experience = '') AS blank_count,
  count(DISTINCT trainer_experience) AS distinct_count FROM trainers
