-- English month names for month numbers 1 to 12.
SELECT * FROM (VALUES (1, 'January'), (2, 'February'), (3, 'March'), (4, 'April'), (5, 'May'), (6, 'June'),
                      (7, 'July'), (8, 'August'), (9, 'September'), (10, 'October'), (11, 'November'),
                      (12, 'December')) AS names(number, name)
