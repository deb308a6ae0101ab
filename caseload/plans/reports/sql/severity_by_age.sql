{{age_report: stored_cases}}
