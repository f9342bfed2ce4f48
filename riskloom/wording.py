"""Portuguese labels shown to applicants and consumed by downstream systems."""

# Decision labels: approve, or decline/review.
APPROVE = "APROVAR"
REVIEW = "NEGAR/REVISAR"

# Direction of a factor's effect on risk.
INCREASES_RISK = "aumenta"
DECREASES_RISK = "reduz"

# Feature display names used in explanations. All history features share one display name.
HISTORY_DISPLAY_NAME = "Histórico de crédito"
DISPLAY_NAMES = {
    "ext_source_1": "Score de crédito externo 1",
    "ext_source_2": "Score de crédito externo 2",
    "ext_source_3": "Score de crédito externo 3",
    "credit_income_ratio": "Crédito ÷ renda",
    "annuity_income_ratio": "Parcela ÷ renda",
    "annuity_credit_ratio": "Parcela ÷ crédito",
    "days_employed": "Tempo de emprego",
    "days_birth": "Idade",
    "code_gender": "Gênero",
    "name_education_type": "Escolaridade",
    "amt_goods_price": "Valor do bem",
    "amt_credit": "Valor do crédito",
    "amt_annuity": "Valor da parcela",
    "amt_income_total": "Renda anual",
    "name_family_status": "Estado civil",
    "occupation_type": "Ocupação",
    "def_30_cnt_social_circle": "Inadimplentes no círculo social",
}
