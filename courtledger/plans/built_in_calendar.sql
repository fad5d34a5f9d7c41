-- The built-in phases: season, phase, first day and last day.
SELECT season, season_type, first_day::DATE AS season_start, last_day::DATE AS season_end
FROM (VALUES ('2020', 'allstar', '2020-02-14', '2020-02-16'),
             ('2020', 'playoffs', '2020-08-17', '2020-10-11'),
             ('2020', 'preseason', '2020-12-11', '2020-12-19'),
             ('2020', 'regular', '2020-12-22', '2021-05-16'),
             ('2021', 'allstar', '2021-03-07', '2021-03-09'),
             ('2021', 'playoffs', '2021-05-22', '2021-07-20'),
             ('2021', 'preseason', '2021-10-03', '2021-10-15'),
             ('2021', 'regular', '2021-10-19', '2022-04-10')) phases(season, season_type, first_day, last_day)
