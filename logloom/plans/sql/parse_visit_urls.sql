WITH {{split_visits}}
SELECT line_id, subject, teacher, valid FROM visit_parsed
