SELECT u.field, u.bad_value, u.good_value FROM upd u
WHERE EXISTS (SELECT 1 FROM conflict c WHERE c.field = u.field AND c.bad_value = u.bad_value)
