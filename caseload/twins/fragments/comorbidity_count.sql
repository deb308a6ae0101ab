len(list_filter([{{comorbidities}}], lambda flag: flag))::INTEGER
