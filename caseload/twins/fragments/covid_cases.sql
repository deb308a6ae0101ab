(FROM stored_cases WHERE classi_fin = 'SRAG por covid-19')
