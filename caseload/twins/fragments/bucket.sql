['0', '1', '2', '3+'][least({{comorbidity_count}}, 3) + 1]
