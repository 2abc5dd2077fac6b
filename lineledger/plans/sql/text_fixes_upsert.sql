SELECT field, bad_value, good_value FROM fixes
