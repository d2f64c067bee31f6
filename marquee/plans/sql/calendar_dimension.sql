-- The date dimension over the fact span: calendar parts, Italian month name, season,
-- holiday (fixed dates, then Easter by the anonymous Gregorian computus) and cinema week.
WITH b AS (SELECT min(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS lo,
                  max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS hi FROM fact_box_office_daily),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b WHERE lo IS NOT NULL),
y0 AS (SELECT DISTINCT year(full_date) AS y FROM d),
y1 AS (SELECT y, y % 19 AS a, y // 100 AS c1, y % 100 AS c2 FROM y0),
y2 AS (SELECT *, c1 // 4 AS dd, c1 % 4 AS e, (c1 + 8) // 25 AS f, c2 // 4 AS i, c2 % 4 AS k FROM y1),
y3 AS (SELECT *, (19 * a + c1 - dd - (c1 - f + 1) // 3 + 15) % 30 AS h FROM y2),
y4 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM y3),
y5 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM y4),
easter AS (SELECT make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                            CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) AS sunday FROM y5),
fixed(md, name) AS (VALUES ('01-01', 'Capodanno'), ('01-06', 'Epifania'), ('04-25', 'Festa della Liberazione'),
                           ('05-01', 'Festa dei Lavoratori'), ('06-02', 'Festa della Repubblica'), ('08-15', 'Ferragosto'),
                           ('11-01', 'Ognissanti'), ('12-08', 'Immacolata Concezione'), ('12-25', 'Natale'),
                           ('12-26', 'Santo Stefano')),
named AS (
  SELECT d.full_date,
         coalesce((SELECT name FROM fixed WHERE md = strftime(d.full_date, '%m-%d')),
                  CASE WHEN d.full_date IN (SELECT sunday FROM easter) THEN 'Pasqua'
                       WHEN d.full_date IN (SELECT CAST(sunday + 1 AS DATE) FROM easter) THEN 'Pasquetta' END) AS holiday_name
  FROM d
),
months(mo, month_name_it) AS (VALUES (1, 'gennaio'), (2, 'febbraio'), (3, 'marzo'), (4, 'aprile'), (5, 'maggio'),
                                     (6, 'giugno'), (7, 'luglio'), (8, 'agosto'), (9, 'settembre'), (10, 'ottobre'),
                                     (11, 'novembre'), (12, 'dicembre'))
SELECT CAST(strftime(n.full_date, '%Y%m%d') AS INTEGER) AS date_key, n.full_date,
       CAST(year(n.full_date) AS INTEGER) AS year, CAST(quarter(n.full_date) AS INTEGER) AS quarter,
       CAST(month(n.full_date) AS INTEGER) AS month, mn.month_name_it,
       CAST(weekofyear(n.full_date) AS INTEGER) AS week_number, CAST(isodow(n.full_date) AS INTEGER) AS day_of_week,
       isodow(n.full_date) IN (6, 7) AS is_weekend, n.holiday_name IS NOT NULL AS is_holiday, n.holiday_name,
       CASE WHEN month(n.full_date) IN (12, 1, 2) THEN 'inverno' WHEN month(n.full_date) IN (3, 4, 5) THEN 'primavera'
            WHEN month(n.full_date) IN (6, 7, 8) THEN 'estate' ELSE 'autunno' END AS season,
       CAST(weekofyear(CAST(n.full_date - CAST((isodow(n.full_date) + 3) % 7 AS INTEGER) AS DATE)) AS INTEGER) AS cinema_week
FROM named n JOIN months mn ON mn.mo = month(n.full_date)
