(
  SELECT
    {{date: COLUMNS('(?i)^(dt_|dose_|dos_)')}},
    CASE COLUMNS({{flag_names}}) WHEN '1' THEN true WHEN '2' THEN false END,
    {{integer: nu_idade_n}} AS nu_idade_n,
    {{real: obes_imc}} AS obes_imc,
    {{label: cs_sexo}} AS cs_sexo,
    {{label: cs_raca}} AS cs_raca,
    {{label: cs_escol_n}} AS cs_escol_n,
    {{label: evolucao}} AS evolucao,
    {{label: classi_fin}} AS classi_fin,
    COLUMNS(lambda name: {{role: name}} IN ('categorical', 'text', 'other'))
  FROM $1
)
