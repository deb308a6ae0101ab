{{comorbidity_report: stored_cases}}
