SELECT DISTINCT classi_fin, evolucao FROM stored_cases
