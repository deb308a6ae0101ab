"""Data dictionary of the notification form: its fields, codes and labels."""

# Yes/no/unknown fields, by section of the form.
SYMPTOMS = (
    "febre",
    "tosse",
    "garganta",
    "dispneia",
    "desc_resp",
    "saturacao",
    "diarreia",
    "vomito",
    "dor_abd",
    "fadiga",
    "perd_olft",
    "perd_pala",
    "outro_sin",
)
COMORBIDITIES = (
    "cardiopati",
    "diabetes",
    "pneumopati",
    "renal",
    "obesidade",
    "imunodepre",
    "hepatica",
    "neurologic",
    "hematologi",
    "sind_down",
)
CARE_FLAGS = ("hospital", "uti", "amostra")
OTHER_RISKS = ("fator_risc", "puerpera", "asma", "out_morbi")
TREATMENT_FLAGS = ("vacina_cov", "vacina", "mae_vac", "antiviral", "trat_cov")
CONTEXT_FLAGS = ("estrang", "pov_ct", "nosocomial", "surto_sg", "co_detec")
FLAGS = (
    COMORBIDITIES
    + SYMPTOMS
    + CARE_FLAGS
    + OTHER_RISKS
    + TREATMENT_FLAGS
    + CONTEXT_FLAGS
)

# Codes of a yes/no/unknown field.
YES, NO, UNKNOWN = "1", "2", "9"

# Code-to-label mappings for sex, race, education, outcome and final diagnosis.
CODE_LABELS = {
    "cs_sexo": {"1": "masculino", "2": "feminino"},
    "cs_raca": {
        "1": "branca",
        "2": "preta",
        "3": "amarela",
        "4": "parda",
        "5": "indígena",
    },
    "cs_escol_n": {
        "0": "Sem escolaridade/Analfabeto",
        "1": "Fundamental 1º ciclo (1ª a 5ª série)",
        "2": "Fundamental 2º ciclo (6ª a 9ª série)",
        "3": "Médio (1º ao 3º ano)",
        "4": "Superior",
        "5": "Não se aplica",
    },
    "evolucao": {"1": "Cura", "2": "Óbito", "3": "Óbito por outras causas"},
    "classi_fin": {
        "1": "SRAG por influenza",
        "2": "SRAG por outro vírus respiratório",
        "3": "SRAG por outro agente etiológico",
        "4": "SRAG não especificado",
        "5": "SRAG por covid-19",
    },
}
# Coded fields that allow the "unknown" code. An unknown diagnosis is left blank instead.
CODED_WITH_UNKNOWN = ("cs_sexo", "cs_raca", "cs_escol_n", "evolucao")

OUTCOMES = tuple(CODE_LABELS["evolucao"].values())
DIAGNOSES = tuple(CODE_LABELS["classi_fin"].values())
DEATH_CODE = "2"
DEATH = CODE_LABELS["evolucao"][DEATH_CODE]
INFLUENZA = CODE_LABELS["classi_fin"]["1"]
UNSPECIFIED = CODE_LABELS["classi_fin"]["4"]
COVID = CODE_LABELS["classi_fin"]["5"]

# Age unit codes (`tp_idade`) and the age bands used in reports.
AGE_IN_DAYS = "1"
AGE_IN_MONTHS = "2"
AGE_IN_YEARS = "3"
AGE_BANDS = ("pediatrico", "adulto", "idoso")

# Default municipality of residence for the city report.
HOME_MUNICIPALITY = "261160"

# Rare risk factors that are mostly null but too informative to drop.
PROTECTED_COLUMNS = (
    "puerpera",
    "hematologi",
    "sind_down",
    "hepatica",
    "renal",
    "obesidade",
)

VACCINE_DOSES = ("dose_1_cov", "dose_2_cov", "dose_ref", "dos_re_bi")
VIRUS_MARKERS = (
    "pcr_sars2",
    "pcr_flu",
    "pcr_vsr",
    "pcr_rino",
    "pcr_adeno",
    "pcr_metap",
)
# Notification number, patient card and lab request. Each identifies a single patient.
IDENTIFIERS = ("nu_notific", "id_pacient", "nu_requis")

# Fields present in both export records and change feed records.
CORE_FIELDS = (
    "nu_notific",
    "dt_notific",
    "dt_sin_pri",
    "dt_nasc",
    "dt_interna",
    "dt_entuti",
    "dt_saiduti",
    "dt_evoluca",
    "dt_digita",
    *VACCINE_DOSES,
    "sg_uf",
    "fab_cov_1",
    "co_mun_res",
    "co_mu_inte",
    "co_uni_not",
    *CODE_LABELS,
    "nu_idade_n",
    "tp_idade",
    "obes_imc",
    "suport_ven",
    "pcr_resul",
    "morb_desc",
    *FLAGS,
)

# Change feed operation codes (`tp_oper`) for inserting and deleting a case.
OPENED, WITHDRAWN = "I", "D"
