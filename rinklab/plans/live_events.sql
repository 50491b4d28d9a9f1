-- Reference SQL (DuckDB) for live snapshots, as a check on the live stream. Every usable
-- snapshot is its own document (key file_name); the final CTEs give each shot event's first
-- version by arrival order and its features on that snapshot.
WITH files AS (
    SELECT file_name AS path, landed_at, body, json_valid(body) AS parses FROM live_snapshots
),
typed AS (
    SELECT path, landed_at, body, parses,
           CASE WHEN parses THEN json_type(body::JSON) END AS top_type
    FROM files
),
checked AS (
    SELECT path, landed_at, body,
           CASE
             WHEN NOT parses THEN 'unparsable'
             WHEN top_type <> 'OBJECT' THEN 'not_object'
             WHEN json_exists(body::JSON, '$.error') THEN 'error'
             WHEN coalesce(json_type(body::JSON, '$.id'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT')
                  OR TRY_CAST(json_extract_string(body::JSON, '$.id') AS BIGINT) = 0 THEN 'no_id'
             WHEN coalesce(json_type(body::JSON, '$.plays'), 'ABSENT') <> 'ARRAY'
                  OR json_array_length(body::JSON, '$.plays') = 0 THEN 'no_plays'
             ELSE 'ok'
           END AS status,
           CASE WHEN parses AND top_type = 'OBJECT'
                     AND coalesce(json_type(body::JSON, '$.id'), 'ABSENT') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body::JSON, '$.id') AS BIGINT) END AS game_id
    FROM typed
),
chosen AS (
    SELECT game_id, path, landed_at, body FROM checked WHERE status = 'ok'
),
play_list AS (
    SELECT game_id, path, landed_at, json_extract(body::JSON, '$.plays[*]') AS ps FROM chosen
),
raw_plays AS (
    SELECT game_id, path, landed_at, CAST(generate_subscripts(ps, 1) - 1 AS INTEGER) AS play_idx, unnest(ps) AS p FROM play_list
),
plays AS (
    SELECT game_id, path, landed_at, play_idx,
           TRY_CAST(json_extract_string(p, '$.eventId') AS BIGINT) AS event_id,
           json_extract_string(p, '$.typeDescKey') AS event_type,
           TRY_CAST(json_extract_string(p, '$.periodDescriptor.number') AS INTEGER) AS period,
           json_extract_string(p, '$.periodDescriptor.periodType') AS period_type,
           json_extract_string(p, '$.timeInPeriod') AS time_in_period,
           json_extract_string(p, '$.timeRemaining') AS time_remaining,
           json_extract_string(p, '$.homeTeamDefendingSide') AS home_defending_side,
           TRY_CAST(json_extract_string(p, '$.details.eventOwnerTeamId') AS BIGINT) AS team_id,
           TRY_CAST(json_extract_string(p, '$.details.xCoord') AS DOUBLE) AS x_coord,
           TRY_CAST(json_extract_string(p, '$.details.yCoord') AS DOUBLE) AS y_coord,
           json_extract_string(p, '$.details.zoneCode') AS zone_code,
           json_extract_string(p, '$.details.shotType') AS shot_type,
           TRY_CAST(json_extract_string(p, '$.details.shootingPlayerId') AS BIGINT) AS shooting_player_id,
           TRY_CAST(json_extract_string(p, '$.details.scoringPlayerId') AS BIGINT) AS scoring_player_id,
           TRY_CAST(json_extract_string(p, '$.details.goalieInNetId') AS BIGINT) AS goalie_id
    FROM raw_plays
),
clocked AS (
    SELECT *,
           CASE WHEN regexp_matches(time_in_period, '^\s*([+-]?[0-9]{1,9})\s*:\s*([+-]?[0-9]{1,9})\s*$') AND period IS NOT NULL
                THEN TRY_CAST((period - 1) * 1200
                     + 60 * CAST(regexp_extract(time_in_period, '^\s*([+-]?[0-9]{1,9})\s*:\s*([+-]?[0-9]{1,9})\s*$', 1) AS BIGINT)
                     + CAST(regexp_extract(time_in_period, '^\s*([+-]?[0-9]{1,9})\s*:\s*([+-]?[0-9]{1,9})\s*$', 2) AS BIGINT) AS INTEGER)
           END AS game_seconds
    FROM plays
),
previous AS (
    SELECT *,
           lag(event_type) OVER w AS last_event_type,
           lag(x_coord) OVER w AS last_x_coord,
           lag(y_coord) OVER w AS last_y_coord,
           lag(game_seconds) OVER w AS last_game_seconds
    FROM clocked
    WINDOW w AS (PARTITION BY path ORDER BY play_idx)
),
deltas AS (
    SELECT *,
           CASE WHEN game_seconds IS NOT NULL AND last_game_seconds IS NOT NULL
                THEN greatest(abs(game_seconds - last_game_seconds)::DOUBLE, 1.0) END AS time_from_last_event,
           sqrt((x_coord - last_x_coord) ^ 2 + (y_coord - last_y_coord) ^ 2) AS distance_from_last_event,
           coalesce(last_event_type IN ('shot-on-goal', 'goal'), false) AS rebound
    FROM previous
),
shots AS (
    SELECT *,
           CASE WHEN shooting_player_id IS NOT NULL AND shooting_player_id <> 0 THEN shooting_player_id
                ELSE scoring_player_id END AS shooter_id,
           goalie_id IS NULL AS empty_net,
           CAST(game_id // 1000000 AS INTEGER) AS season,
           CAST((game_id // 10000) % 100 AS INTEGER) AS game_type
    FROM deltas
    WHERE event_type IN ('shot-on-goal', 'goal')
),
segments AS (
    SELECT path, team_id, period,
           min(CASE WHEN zone_code IN ('O', 'D') THEN play_idx END) AS deciding_play_idx
    FROM shots
    WHERE team_id IS NOT NULL AND period IS NOT NULL
    GROUP BY path, team_id, period
),
nets AS (
    SELECT s.path, s.team_id, s.period, s.deciding_play_idx,
           CAST(CASE
             WHEN d.zone_code = 'O' AND d.x_coord > 0 THEN 90
             WHEN d.zone_code = 'O' THEN -90
             WHEN d.zone_code = 'D' AND d.x_coord > 0 THEN -90
             WHEN d.zone_code = 'D' THEN 90
             ELSE 90
           END AS INTEGER) AS net_x
    FROM segments s
    LEFT JOIN shots d ON d.path = s.path AND d.play_idx = s.deciding_play_idx
),
geometry AS (
    SELECT s.*, n.net_x, n.deciding_play_idx, CAST(0 AS INTEGER) AS net_y,
           sqrt((s.x_coord - n.net_x) ^ 2 + s.y_coord ^ 2) AS distance_from_net,
           CASE WHEN (s.y_coord < 0 AND n.net_x > 0) OR (s.y_coord > 0 AND n.net_x < 0)
                THEN -degrees(atan2(abs(s.y_coord), abs(s.x_coord - n.net_x)))
                ELSE degrees(atan2(abs(s.y_coord), abs(s.x_coord - n.net_x))) END AS angle_from_net,
           CASE WHEN (s.last_y_coord < 0 AND n.net_x > 0) OR (s.last_y_coord > 0 AND n.net_x < 0)
                THEN -degrees(atan2(abs(s.last_y_coord), abs(s.last_x_coord - n.net_x)))
                ELSE degrees(atan2(abs(s.last_y_coord), abs(s.last_x_coord - n.net_x))) END AS last_angle,
           CAST(s.event_type = 'goal' AS INTEGER) AS is_goal
    FROM shots s
    JOIN nets n ON n.path = s.path AND n.team_id = s.team_id AND n.period = s.period
),
features AS (
    SELECT path, game_id, play_idx, season, game_type, event_id, event_type, period, time_in_period, time_remaining,
           team_id, x_coord, y_coord, shooter_id, goalie_id, shot_type, empty_net, zone_code,
           distance_from_net, angle_from_net, is_goal, net_x, net_y, game_seconds, last_event_type,
           last_x_coord, last_y_coord, time_from_last_event, distance_from_last_event, rebound,
           CASE WHEN rebound THEN angle_from_net - last_angle END AS change_in_shot_angle,
           CASE WHEN rebound THEN distance_from_last_event / time_from_last_event END AS speed,
           deciding_play_idx
    FROM geometry
),
firsts AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY game_id, event_id ORDER BY landed_at, path, play_idx) AS rn
        FROM shots s WHERE event_id IS NOT NULL
    ) WHERE rn = 1
),
events AS (
    SELECT f.game_id, f.event_id, f.path AS first_file_name, f.landed_at, f.play_idx, f.event_type, f.team_id,
           f.x_coord, f.y_coord, f.shot_type, coalesce(x.is_goal, CAST(f.event_type = 'goal' AS INTEGER)) AS is_goal,
           x.net_x, x.distance_from_net, x.angle_from_net, x.time_from_last_event, x.distance_from_last_event,
           x.speed, x.change_in_shot_angle, x.rebound, x.game_seconds, x.period
    FROM firsts f LEFT JOIN features x ON x.path = f.path AND x.play_idx = f.play_idx
)
