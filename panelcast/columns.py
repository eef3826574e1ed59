"""Column names for the lender's source tables and for the columns derived from them."""

ROW_ID = "row_id"
PERIOD = "periodo"
CATEGORY = "emitente_categoria"
PURPOSE = "finalidade"
PRODUCT = "produto"
CENTRAL = "cod_central"
COOPERATIVE = "cod_cooperativa"
BRANCH = "cod_agencia"
BORROWER = "documento_pessoa"
VALUE = "soma_total_maximos"
INTEREST = "valor_juros"
CONTRACT_COUNT = "contagem_contratos"
MODEL = "modelo"
FEED_ID = "feed_id"
PROPOSAL_ID = "proposal_id"
SCORE_ID = "score_id"
SENT_AT = "sent_at"

TEXT_COLUMNS = (CATEGORY, PURPOSE, PRODUCT)
CODE_COLUMNS = (CENTRAL, COOPERATIVE, BRANCH)
# Average ticket size, interest and insurance premium. These are only available once the contract value is known.
AUXILIARY_MEASURES = ("ticket_medio", INTEREST, "valor_aliq_proagro")

MONTH = "month"
AMOUNT = "amount"
TOTAL = "total"
CONTRACTS = "contracts"
SPLIT = "split"
ORIGIN = "origin"
POSITION = "row_position"
ACTUAL = "actual"
PREDICTION = "prediction"
CALIBRATED = "calibrated"
