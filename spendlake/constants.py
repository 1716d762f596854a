"""Fixed values that are part of the data contract.

Column names and labels stay in Portuguese because downstream consumers
(dashboards, exported CSVs) read them by these exact names.
"""

# Header spellings accepted in statement files, after stripping and
# lower-casing, mapped to the canonical column names.
HEADER_ALIASES = {
    "data de compra": "data_compra",
    "nome no cartão": "nome_titular",
    "nome no cartao": "nome_titular",
    "final do cartão": "final_cartao",
    "final do cartao": "final_cartao",
    "categoria": "categoria",
    "descrição": "descricao",
    "descricao": "descricao",
    "parcela": "parcela",
    "valor (em us$)": "valor_usd",
    "valor (em us|": "valor_usd",
    "valor em us$": "valor_usd",
    "cotação (em r$)": "cotacao",
    "cotacao (em r$)": "cotacao",
    "cotação": "cotacao",
    "cotacao": "cotacao",
    "valor (em r$)": "valor_brl",
    "valor em r$": "valor_brl",
    "valor (em r|": "valor_brl",
}

# The nine statement fields, in file order.
STATEMENT_FIELDS = [
    "data_compra",
    "nome_titular",
    "final_cartao",
    "categoria",
    "descricao",
    "parcela",
    "valor_usd",
    "cotacao",
    "valor_brl",
]

# Whole-field tokens that statement readers treat as a missing value
# (the default NA spellings of common CSV readers), besides the empty string.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Characters stripped from both ends of text fields: the Unicode white space
# set of Python's str.strip(), written as code points.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Portuguese weekday names, Monday first.
WEEKDAY_NAMES = [
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
]

# Portuguese month names, January first.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

UNCATEGORIZED = "Não Categorizado"
UNKNOWN_MERCHANT = "Não Informado"
BILL_PAYMENT_TERM = "INCLUSAO DE PAGAMENTO"

# Installment text meaning "paid at once", compared in lower case.
SINGLE_PAYMENT_TOKENS = ["única", "unica", "1", ""]

# Purchase dates a statement may carry (the range pandas timestamps cover).
MIN_PURCHASE_DATE = "1677-09-22"
MAX_PURCHASE_DATE = "2262-04-11"

# Installment bands: (upper bound of total_parcelas, report label, dashboard label);
# the first band whose bound is not exceeded wins, the last has no bound.
INSTALLMENT_BANDS = [
    (1, "À Vista", "1x (À Vista)"),
    (3, "Parcelado 2-3x", "2-3x"),
    (6, "Parcelado 4-6x", "4-6x"),
    (12, "Parcelado 7-12x", "7-12x"),
    (None, "Parcelado 13x+", "13x+"),
]

# Cleaning rules in the order they remove lines, with their report names.
RULE_REPEATED = "repetidas"
RULE_BLANK = "em_branco"
RULE_BAD_DATE = "data_invalida"
RULE_BILL_PAYMENT = "pagamento_fatura"
RULE_FOREIGN_FEE = "taxa_estrangeira"
RULE_READ = "lidas"
RULE_KEPT = "mantidas"

STATEMENT_FILE_GLOB_REGEX = r"^Fatura_.*\.csv$"
