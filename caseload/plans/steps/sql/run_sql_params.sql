SELECT classi_fin FROM stored_cases WHERE classi_fin IS NOT NULL EXCEPT {{labels: classi_fin}}
