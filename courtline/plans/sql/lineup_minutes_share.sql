WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
mins AS (SELECT *, CASE WHEN regexp_matches(trim(minutes), '^(\d+):(\d{2})(:\d*)?$')
    THEN CAST(regexp_extract(trim(minutes), '^(\d+):(\d{2})(:\d*)?$', 1) AS DOUBLE)
       + CAST(regexp_extract(trim(minutes), '^(\d+):(\d{2})(:\d*)?$', 2) AS DOUBLE) / 60.0 END AS minutes_dec
  FROM clean),
sided AS (SELECT *, sum(minutes_dec) OVER (PARTITION BY game_id, team) AS side_minutes FROM mins),
played AS (SELECT season, player_id, game_id, team, round_no, minutes_dec, side_minutes,
    CASE WHEN side_minutes <> 0 THEN minutes_dec / side_minutes END AS minutes_share
  FROM sided WHERE player_id <> 'TEAM' AND NOT coalesce(upper(trim(minutes)) = 'DNP', false))
SELECT season, player_id, game_id, team, round_no, minutes_dec, side_minutes, minutes_share,
  avg(minutes_share) OVER (PARTITION BY season, player_id ORDER BY round_no, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS share_mean5
FROM played
