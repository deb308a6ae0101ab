WITH admitted AS (FROM {{latest_messages}} WHERE tp_oper != 'D' AND hospital)
{{comorbidity_report: admitted}}
