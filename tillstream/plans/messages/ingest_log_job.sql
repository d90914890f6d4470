SELECT {hour_folder: arrival_ms} AS hour_folder, line FROM valid_messages
