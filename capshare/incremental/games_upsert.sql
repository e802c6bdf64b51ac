SELECT DISTINCT * FROM schedules QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY game_id)
