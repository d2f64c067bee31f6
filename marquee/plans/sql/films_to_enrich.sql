-- Current film versions without a catalog id.
SELECT film_key, title_cineguru FROM dim_film WHERE is_current AND tmdb_id IS NULL
