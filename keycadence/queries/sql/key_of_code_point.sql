CASE WHEN code_point BETWEEN 0 AND 1114111 AND code_point NOT BETWEEN 55296 AND 57343
     THEN chr(code_point::INTEGER) END
