'(?i)^(dt_|dose_|dos_)'
