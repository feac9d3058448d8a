WITH {{split_visits}}
SELECT DISTINCT subject FROM visit_parsed WHERE valid
