-- Whether time_stamp is a real instant in the accepted notation.
${is_dated} AND regexp_full_match(time_stamp, '.{10}T([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
