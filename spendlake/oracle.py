"""DuckDB SQL that states independently what some jobs return.

The tests run these statements in DuckDB over the same Parquet tables
(registered as views ``statement_rows``, ``statement_files``,
``loaded_files``, ``dashboard_requests``) and compare with the Spark jobs.
``CLEAN_STATEMENTS_SQL`` restates every cleaning rule; the report statements
build on it as the CTE ``t``.
"""

from __future__ import annotations

from spendlake.constants import NULL_TOKENS, WHITESPACE_CHARS


def _sql_text(s: str) -> str:
    """A SQL string literal made of chr() calls (safe for any character)."""
    return " || ".join(f"chr({ord(c)})" for c in s)


_WS = _sql_text(WHITESPACE_CHARS)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}))"


def _clean(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN '' ELSE trim({c}, {_WS}) END"


def _amount(c: str, typ: str) -> str:
    kept = f"regexp_replace({c}, '[^0-9.,-]', '', 'g')"
    text = (f"CASE WHEN regexp_matches({kept}, ',[^.]*$') THEN replace(replace({kept}, '.', ''), ',', '.') "
            f"ELSE replace({kept}, ',', '') END")
    return (f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({text}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN CAST({text} AS {typ}) END")


_FIELDS = ["data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela", "valor_usd", "cotacao", "valor_brl"]
_BLANK = " AND ".join(_missing(f) for f in _FIELDS)
_DATE_TEXT = f"trim(data_compra, {_WS})"
_DATE = (
    f"CASE WHEN NOT {_missing('data_compra')} AND regexp_full_match({_DATE_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
    f"try_cast(printf('%04d-%02d-%02d', CAST(split_part({_DATE_TEXT}, '/', 3) AS INT), "
    f"CAST(split_part({_DATE_TEXT}, '/', 2) AS INT), CAST(split_part({_DATE_TEXT}, '/', 1) AS INT)) AS DATE) END"
)
_MERCHANT = (f"trim(upper(CASE WHEN {_clean('descricao')} IN ('', '-') THEN 'Não Informado' ELSE {_clean('descricao')} END), {_WS})")
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + "]"

CLEAN_STATEMENTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT * FROM statement_rows
), ruled AS (
  SELECT arquivo_origem, linha,
    {_BLANK} AS blank,
    CASE WHEN ({_DATE}) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN ({_DATE}) END AS data_compra,
    {_clean('nome_titular')} AS nome_titular,
    {_clean('final_cartao')} AS final_cartao,
    CASE WHEN {_clean('categoria')} IN ('', '-') THEN 'Não Categorizado' ELSE {_clean('categoria')} END AS categoria,
    {_MERCHANT} AS descricao,
    {_clean('parcela')} AS parcela,
    valor_usd AS raw_usd, cotacao AS raw_rate, valor_brl AS raw_brl
  FROM lines
), live AS (
  SELECT arquivo_origem, linha, data_compra, nome_titular, final_cartao, categoria, descricao, parcela,
    {_amount('raw_usd', 'DECIMAL(15,2)')} AS valor_usd,
    {_amount('raw_rate', 'DECIMAL(10,4)')} AS cotacao,
    {_amount('raw_brl', 'DECIMAL(15,2)')} AS valor_brl
  FROM ruled
  WHERE NOT blank AND data_compra IS NOT NULL AND position('INCLUSAO DE PAGAMENTO' IN descricao) = 0
), kept AS (
  SELECT * FROM live l
  WHERE NOT (coalesce(l.valor_usd, 0) = 0 AND EXISTS (
    SELECT 1 FROM live u WHERE u.valor_usd > 0 AND u.data_compra = l.data_compra AND u.descricao = l.descricao))
), t AS (
  SELECT arquivo_origem, linha, data_compra, nome_titular, final_cartao, categoria, descricao, parcela,
    valor_usd, cotacao, valor_brl,
    CASE WHEN lower(parcela) IN ('única', 'unica', '1', '') THEN 1
         ELSE TRY_CAST(regexp_extract(parcela, '^([0-9]+){_WS_CLASS}*/{_WS_CLASS}*([0-9]+)', 1) AS INTEGER) END AS num_parcela,
    CASE WHEN lower(parcela) IN ('única', 'unica', '1', '') THEN 1
         ELSE TRY_CAST(regexp_extract(parcela, '^([0-9]+){_WS_CLASS}*/{_WS_CLASS}*([0-9]+)', 2) AS INTEGER) END AS total_parcelas,
    CAST(day(data_compra) AS INTEGER) AS dia, CAST(month(data_compra) AS INTEGER) AS mes,
    CAST(quarter(data_compra) AS INTEGER) AS trimestre, CAST(year(data_compra) AS INTEGER) AS ano,
    ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(data_compra)] AS dia_semana,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data_compra)] AS nome_mes
  FROM kept
)
"""


def _with_t(body: str) -> str:
    return CLEAN_STATEMENTS_SQL + body


_MEAN = "CAST(sum(valor_brl) AS DOUBLE) / count(valor_brl)"

TOP_CATEGORIES_SQL = _with_t(f"""
, c AS (SELECT categoria AS nome_categoria, count(*) AS total_transacoes,
               CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl, {_MEAN} AS ticket_medio
        FROM t WHERE valor_brl > 0 GROUP BY categoria)
SELECT nome_categoria, total_transacoes, gasto_total_brl,
       CAST(round(100.0 * gasto_total_brl / sum(gasto_total_brl) OVER (), 2) AS DOUBLE) AS pct_total, ticket_medio
FROM c ORDER BY gasto_total_brl DESC, nome_categoria LIMIT 10
""")

SPEND_BY_CARD_SQL = _with_t(f"""
SELECT nome_titular, final_cartao, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl,
       {_MEAN} AS ticket_medio_brl, min(data_compra) AS primeira_compra, max(data_compra) AS ultima_compra
FROM t WHERE valor_brl > 0 GROUP BY nome_titular, final_cartao
""")

MONTHLY_TREND_SQL = _with_t(f"""
SELECT ano, mes, nome_mes, make_date(ano, mes, 1) AS periodo, count(*) AS total_transacoes,
       CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl, {_MEAN} AS ticket_medio,
       CAST(sum(CASE WHEN valor_brl < 0 THEN abs(valor_brl) ELSE 0 END) AS DECIMAL(25,2)) AS total_estornos_brl
FROM t GROUP BY ano, mes, nome_mes
""")

REFUNDS_SQL = _with_t("""
SELECT nome_titular, categoria AS nome_categoria, count(*) AS qtd_estornos,
       CAST(sum(abs(valor_brl)) AS DECIMAL(25,2)) AS total_estornado_brl,
       min(data_compra) AS primeiro_estorno, max(data_compra) AS ultimo_estorno
FROM t WHERE valor_brl < 0 GROUP BY nome_titular, categoria
""")

INTERNATIONAL_SPEND_SQL = _with_t("""
SELECT nome_titular, categoria AS nome_categoria, count(*) AS qtd_transacoes,
       CAST(sum(valor_usd) AS DECIMAL(25,2)) AS total_usd, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS total_brl,
       CAST(sum(cotacao) AS DOUBLE) / count(cotacao) AS cotacao_media
FROM t WHERE valor_usd > 0 GROUP BY nome_titular, categoria
""")

OVERALL_KPIS_SQL = _with_t("""
SELECT count(*) AS total_transacoes,
       count(DISTINCT (nome_titular, final_cartao)) AS total_titulares,
       count(DISTINCT categoria) AS total_categorias,
       count(DISTINCT descricao) AS total_estabelecimentos,
       count(DISTINCT data_compra) AS dias_com_transacao,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(25,2)) AS receita_bruta_brl,
       CAST(sum(abs(valor_brl)) FILTER (WHERE valor_brl < 0) AS DECIMAL(25,2)) AS total_estornos_brl,
       CAST(sum(valor_brl) AS DECIMAL(25,2)) AS saldo_liquido_brl,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DOUBLE) / count(valor_brl) FILTER (WHERE valor_brl > 0) AS ticket_medio_brl,
       max(valor_brl) AS maior_compra_brl, min(data_compra) AS inicio_periodo, max(data_compra) AS fim_periodo
FROM t
""")

HOLDER_COMPARISON_SQL = _with_t(f"""
SELECT nome_titular, count(*) AS qtd_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl,
       {_MEAN} AS ticket_medio, quantile_cont(CAST(valor_brl AS DOUBLE), 0.5) AS mediana_brl,
       max(valor_brl) AS maior_compra, min(valor_brl) AS menor_compra, count(DISTINCT mes) AS meses_ativos,
       count(DISTINCT categoria) AS categorias_distintas, count(DISTINCT descricao) AS estabelecimentos_distintos
FROM t WHERE valor_brl > 0 GROUP BY nome_titular
""")

CHECK_DUPLICATES_SQL = _with_t("""
SELECT count(*) AS n FROM (
  SELECT 1 FROM t GROUP BY data_compra, nome_titular, final_cartao, descricao, valor_brl HAVING count(*) > 1)
""")

CLEANING_RULE_COUNTS_SQL = _with_t("""
SELECT 'lidas' AS regra, (SELECT count(*) FROM statement_rows) AS linhas
UNION ALL SELECT 'repetidas', (SELECT count(*) FROM statement_rows) - (SELECT count(*) FROM lines)
UNION ALL SELECT 'em_branco', (SELECT count(*) FROM ruled WHERE blank)
UNION ALL SELECT 'data_invalida', (SELECT count(*) FROM ruled WHERE NOT blank AND data_compra IS NULL)
UNION ALL SELECT 'pagamento_fatura', (SELECT count(*) FROM ruled WHERE NOT blank AND data_compra IS NOT NULL
                                        AND position('INCLUSAO DE PAGAMENTO' IN descricao) > 0)
UNION ALL SELECT 'taxa_estrangeira', (SELECT count(*) FROM live) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'mantidas', (SELECT count(*) FROM t)
""")

SPEND_BY_HOLDER_MONTH_SQL = _with_t("""
SELECT nome_titular, ano, mes, nome_mes, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_brl
FROM t WHERE valor_brl > 0 GROUP BY nome_titular, ano, mes, nome_mes
""")

CATEGORIES_BY_HOLDER_SQL = _with_t("""
SELECT nome_titular, categoria AS nome_categoria, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl
FROM t WHERE valor_brl > 0 GROUP BY nome_titular, categoria
""")

TOP_MERCHANTS_SQL = _with_t(f"""
SELECT descricao AS nome_estabelecimento, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl,
       {_MEAN} AS ticket_medio, count(DISTINCT (nome_titular, final_cartao)) AS titulares_distintos
FROM t WHERE valor_brl > 0 GROUP BY descricao ORDER BY gasto_total_brl DESC, nome_estabelecimento LIMIT 15
""")

_BAND = ("CASE WHEN total_parcelas = 1 THEN '{0}' WHEN total_parcelas <= 3 THEN '{1}' WHEN total_parcelas <= 6 THEN '{2}' "
         "WHEN total_parcelas <= 12 THEN '{3}' ELSE '{4}' END")
_REPORT_BAND = _BAND.format("À Vista", "Parcelado 2-3x", "Parcelado 4-6x", "Parcelado 7-12x", "Parcelado 13x+")
_DASH_BAND = _BAND.format("1x (À Vista)", "2-3x", "4-6x", "7-12x", "13x+")

INSTALLMENT_BANDS_SQL = _with_t(f"""
, b AS (SELECT {_REPORT_BAND} AS faixa_parcelamento, count(*) AS total_transacoes,
               CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl, {_MEAN} AS ticket_medio
        FROM t WHERE valor_brl > 0 AND total_parcelas IS NOT NULL GROUP BY 1)
SELECT faixa_parcelamento, total_transacoes, gasto_total_brl, ticket_medio,
       CAST(round(100.0 * total_transacoes / sum(total_transacoes) OVER (), 2) AS DOUBLE) AS pct_transacoes
FROM b
""")

WEEKDAY_PROFILE_SQL = _with_t(f"""
SELECT dia_semana, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total_brl, {_MEAN} AS ticket_medio
FROM t WHERE valor_brl > 0 GROUP BY dia_semana
""")

SLICE_KPIS_SQL = _with_t("""
SELECT count(*) AS total_transacoes, count(DISTINCT (nome_titular, final_cartao)) AS total_titulares,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(25,2)) AS receita_bruta,
       CAST(sum(abs(valor_brl)) FILTER (WHERE valor_brl < 0) AS DECIMAL(25,2)) AS total_estornos,
       CAST(sum(valor_brl) AS DECIMAL(25,2)) AS saldo_liquido,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DOUBLE) / count(valor_brl) FILTER (WHERE valor_brl > 0) AS ticket_medio,
       max(valor_brl) AS maior_compra, count(DISTINCT categoria) AS categorias_ativas
FROM t
""")

SLICE_MONTHLY_SQL = _with_t("""
SELECT make_date(ano, mes, 1) AS periodo, ano, mes, nome_mes, count(*) AS total_transacoes,
       CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(25,2)) AS compras,
       CAST(sum(abs(valor_brl)) FILTER (WHERE valor_brl < 0) AS DECIMAL(25,2)) AS estornos,
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DOUBLE) / count(valor_brl) FILTER (WHERE valor_brl > 0) AS ticket_medio
FROM t GROUP BY ano, mes, nome_mes
""")

SLICE_INSTALLMENTS_SQL = _with_t(f"""
SELECT {_DASH_BAND} AS faixa, count(*) AS total_transacoes, CAST(sum(valor_brl) AS DECIMAL(25,2)) AS gasto_total
FROM t WHERE valor_brl > 0 AND total_parcelas IS NOT NULL GROUP BY 1
""")

FILTER_DOMAINS_SQL = _with_t("""
SELECT DISTINCT 'titulares' AS lista, nome_titular AS valor FROM t
UNION ALL SELECT DISTINCT 'categorias', categoria FROM t
UNION ALL SELECT DISTINCT 'anos', CAST(ano AS VARCHAR) FROM t
""")

DUPLICATE_FACT_GROUPS_SQL = _with_t("""
SELECT data_compra, nome_titular, final_cartao, descricao, valor_brl, count(*) AS linhas,
       count(DISTINCT arquivo_origem) AS arquivos, count(DISTINCT num_parcela) AS parcelas_distintas
FROM t GROUP BY data_compra, nome_titular, final_cartao, descricao, valor_brl HAVING count(*) > 1
""")

INSTALLMENT_PLANS_SQL = _with_t("""
SELECT nome_titular, final_cartao, data_compra, descricao, valor_brl, total_parcelas,
       count(DISTINCT num_parcela) AS parcelas_vistas, max(num_parcela) AS ultima_parcela,
       count(DISTINCT arquivo_origem) AS arquivos, CAST(valor_brl * total_parcelas AS DECIMAL(25,2)) AS valor_previsto,
       total_parcelas - max(num_parcela) AS parcelas_restantes
FROM t WHERE total_parcelas > 1 GROUP BY nome_titular, final_cartao, data_compra, descricao, valor_brl, total_parcelas
""")

MERCHANT_CATEGORY_SUGGEST_SQL = _with_t("""
, c AS (SELECT descricao, categoria, count(*) AS n FROM t GROUP BY descricao, categoria),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY descricao ORDER BY n DESC, categoria) AS r
             FROM c WHERE categoria <> 'Não Categorizado'),
  u AS (SELECT descricao, n FROM c WHERE categoria = 'Não Categorizado')
SELECT u.descricao AS nome_estabelecimento, ranked.categoria AS categoria_sugerida, u.n AS linhas_sem_categoria, ranked.n AS apoio
FROM u JOIN ranked ON ranked.descricao = u.descricao AND ranked.r = 1
""")

CHECK_UNCATEGORIZED_SQL = _with_t("SELECT count(*) FILTER (WHERE categoria = 'Não Categorizado') AS n FROM t")
CHECK_ZERO_AMOUNTS_SQL = _with_t("SELECT count(*) FILTER (WHERE coalesce(valor_brl, 0) = 0) AS n FROM t")
CHECK_DATE_RANGE_SQL = _with_t("SELECT count(DISTINCT data_compra) FILTER (WHERE ano < 2025 OR ano > 2026) AS n FROM t")
CHECK_SOURCE_FILES_SQL = _with_t("SELECT count(DISTINCT arquivo_origem) AS n FROM t")
CHECK_MIN_PURCHASE_SQL = _with_t("SELECT min(valor_brl) FILTER (WHERE valor_brl > 0) AS valor FROM t")

PARSE_PURCHASE_DATES_SQL = f"""
SELECT arquivo_origem, linha, d AS data_compra FROM (
  SELECT arquivo_origem, linha, {_DATE} AS d FROM statement_rows)
WHERE d BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
"""

NORMALIZE_AMOUNTS_SQL = f"""
SELECT arquivo_origem, linha, {_amount('valor_usd', 'DECIMAL(15,2)')} AS valor_usd,
       {_amount('cotacao', 'DECIMAL(10,4)')} AS cotacao, {_amount('valor_brl', 'DECIMAL(15,2)')} AS valor_brl
FROM statement_rows
"""

NORMALIZE_MERCHANT_SQL = f"SELECT arquivo_origem, linha, {_MERCHANT} AS descricao FROM statement_rows"

DROP_BLANK_ROWS_SQL = f"SELECT * FROM statement_rows WHERE NOT ({_BLANK})"


REFUND_PURCHASE_MATCH_SQL = _with_t("""
, pairs AS (
  SELECT r.arquivo_origem, r.linha, c.data_compra, c.valor_brl,
         row_number() OVER (PARTITION BY r.arquivo_origem, r.linha ORDER BY c.data_compra DESC, c.valor_brl) AS place
  FROM t r JOIN t c USING (nome_titular, final_cartao, descricao)
  WHERE r.valor_brl < 0 AND c.valor_brl >= -r.valor_brl AND c.data_compra <= r.data_compra)
SELECT r.arquivo_origem, r.linha, r.nome_titular, r.final_cartao, r.descricao, r.data_compra AS data_estorno,
       -r.valor_brl AS valor_estorno, p.data_compra, p.valor_brl AS valor_compra, r.data_compra - p.data_compra AS dias
FROM t r LEFT JOIN pairs p ON p.arquivo_origem = r.arquivo_origem AND p.linha = r.linha AND p.place = 1
WHERE r.valor_brl < 0
""")

INTERNATIONAL_COST_SQL = _with_t("""
, usd AS (SELECT nome_titular, final_cartao, data_compra, descricao, count(*) AS compras, sum(valor_usd) AS total_usd,
                 coalesce(sum(valor_brl), 0) AS compra_brl
          FROM live WHERE valor_usd > 0 GROUP BY ALL),
fees AS (SELECT nome_titular, final_cartao, data_compra, descricao, count(*) AS taxas, sum(valor_brl) AS taxa_brl
         FROM live WHERE coalesce(valor_usd, 0) = 0 AND valor_brl > 0 GROUP BY ALL)
SELECT usd.*, coalesce(taxas, 0), coalesce(taxa_brl, 0), compra_brl + coalesce(taxa_brl, 0),
       CASE WHEN compra_brl <> 0 THEN 100 * CAST(coalesce(taxa_brl, 0) AS DOUBLE) / CAST(compra_brl AS DOUBLE) END
FROM usd LEFT JOIN fees USING (nome_titular, final_cartao, data_compra, descricao)
""")

RECURRING_CHARGES_SQL = _with_t("""
, m AS (SELECT DISTINCT nome_titular, final_cartao, descricao, CAST(date_trunc('month', data_compra) AS DATE) AS month
        FROM t WHERE valor_brl > 0 AND total_parcelas = 1),
starts AS (SELECT * FROM m a WHERE NOT EXISTS (SELECT 1 FROM m b WHERE
  (b.nome_titular, b.final_cartao, b.descricao) = (a.nome_titular, a.final_cartao, a.descricao) AND b.month = a.month - INTERVAL 1 MONTH)),
runs AS (SELECT t.*, date_trunc('month', t.data_compra) AS month, max(s.month) AS first_month
  FROM t JOIN starts s ON (s.nome_titular, s.final_cartao, s.descricao) = (t.nome_titular, t.final_cartao, t.descricao)
    AND s.month <= t.data_compra
  WHERE t.valor_brl > 0 AND t.total_parcelas = 1 GROUP BY ALL)
SELECT nome_titular, final_cartao, descricao, first_month AS mes_inicio, CAST(max(month) AS DATE) AS mes_fim,
       count(DISTINCT month) AS meses, count(*) AS cobrancas, sum(valor_brl) AS total_brl, min(valor_brl) AS menor_valor, max(valor_brl) AS maior_valor
FROM runs GROUP BY ALL HAVING count(DISTINCT month) >= 3
""")

UNUSUAL_PURCHASES_SQL = _with_t("""
, q AS (SELECT nome_titular, final_cartao, quantile_cont(CAST(valor_brl AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(valor_brl AS DOUBLE), 0.75) AS q3
        FROM t WHERE valor_brl > 0 GROUP BY ALL)
SELECT arquivo_origem, linha, nome_titular, final_cartao, data_compra, descricao, valor_brl, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(25,4)) AS limite
FROM t JOIN q USING (nome_titular, final_cartao)
WHERE valor_brl > CAST(q3 + 3 * (q3 - q1) AS DECIMAL(25,4))
""")

_CLOSED = "TRY_CAST(nullif(regexp_extract({}, '^Fatura_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)"

INSTALLMENT_FORECAST_SQL = _with_t(f"""
, s AS (SELECT *, date_trunc('month', {_CLOSED.format('arquivo_origem')}) AS seen FROM t),
p AS (SELECT nome_titular, final_cartao, data_compra, descricao, valor_brl, total_parcelas,
             max(num_parcela) AS last, arg_max(seen, (num_parcela, seen)) AS seen
      FROM s WHERE seen IS NOT NULL AND valor_brl > 0 AND total_parcelas > 1 GROUP BY ALL),
due AS (SELECT *, CAST(seen + to_months(CAST(k AS INTEGER)) AS DATE) AS mes_fatura FROM (SELECT *, unnest(range(1, total_parcelas - last + 1)) AS k FROM p))
SELECT nome_titular, final_cartao, mes_fatura, count(*) AS parcelas, sum(valor_brl) AS valor_previsto
FROM due WHERE mes_fatura > (SELECT max(seen) FROM s) GROUP BY ALL
""")

LATE_INSTALLMENT_LINES_SQL = _with_t(f"""
, s AS (SELECT *, {_CLOSED.format('arquivo_origem')} AS data_fechamento,
               date_diff('month', data_compra, {_CLOSED.format('arquivo_origem')}) AS meses_atraso
        FROM t WHERE total_parcelas > 1)
SELECT arquivo_origem, linha, data_fechamento, data_compra, nome_titular, final_cartao, descricao, num_parcela, total_parcelas,
       valor_brl, meses_atraso, meses_atraso - num_parcela + 1 AS meses_sem_explicacao
FROM s WHERE meses_atraso >= 12
""")

MERCHANT_SPEND_SHARE_BY_MONTH_SQL = _with_t("""
SELECT ano, mes, descricao, count(*) AS total_transacoes, sum(valor_brl) AS gasto_total_brl,
       100 * CAST(sum(valor_brl) AS DOUBLE) / CAST(sum(sum(valor_brl)) OVER (PARTITION BY ano, mes) AS DOUBLE) AS pct_mes
FROM t WHERE valor_brl > 0 GROUP BY ano, mes, descricao
""")

_ACCOUNT = "regexp_extract({}, '^Fatura_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[_+]([0-9]+)(?s:.*)[.]csv$', 1)"

MISSING_STATEMENTS_SQL = f"""
WITH names AS (
  SELECT arquivo_origem AS name FROM statement_rows UNION SELECT arquivo_origem FROM loaded_files
  UNION SELECT regexp_extract(path, '[^/]*$') FROM statement_files),
closed AS (SELECT {_ACCOUNT.format('name')} AS conta, {_CLOSED.format('name')} AS day FROM names),
c AS (SELECT conta, day, date_trunc('month', day) AS month FROM closed WHERE conta <> '' AND day IS NOT NULL),
months AS (SELECT conta, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS mes FROM c GROUP BY conta)
SELECT conta, CAST(mes AS DATE) AS mes, (SELECT max(day) FROM c WHERE c.conta = m.conta AND c.month < mes) AS fechamento_anterior,
       (SELECT min(day) FROM c WHERE c.conta = m.conta AND c.month > mes) AS fechamento_seguinte
FROM months m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.conta = m.conta AND c.month = mes)
"""

ACCOUNT_BALANCES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (arquivo_origem, linha) * FROM statement_rows),
a AS (SELECT {_ACCOUNT.format('arquivo_origem')} AS conta, {_CLOSED.format('arquivo_origem')} AS data_fechamento,
             coalesce({_amount('valor_brl', 'DECIMAL(15,2)')}, 0) AS v, position('INCLUSAO DE PAGAMENTO' IN {_MERCHANT}) > 0 AS paid
      FROM lines),
s AS (SELECT conta, data_fechamento, coalesce(sum(v) FILTER (WHERE NOT paid AND v > 0), 0) AS cobrancas,
             coalesce(-sum(v) FILTER (WHERE NOT paid AND v < 0), 0) AS creditos, coalesce(-sum(v) FILTER (WHERE paid), 0) AS pagamentos
      FROM a WHERE conta <> '' AND data_fechamento IS NOT NULL GROUP BY ALL)
SELECT conta, data_fechamento, cobrancas, creditos, pagamentos, saldo - cobrancas + creditos + pagamentos AS saldo_anterior, saldo
FROM (SELECT *, sum(cobrancas - creditos - pagamentos) OVER (PARTITION BY conta ORDER BY data_fechamento) AS saldo FROM s)
"""

CREATE_WAREHOUSE_SQL = _with_t("""
, sizes AS (SELECT (SELECT count(DISTINCT data_compra) FROM t) AS datas, (SELECT count(*) FROM (SELECT DISTINCT nome_titular, final_cartao FROM t)) AS cards,
                   (SELECT count(DISTINCT categoria) FROM t) AS categories, (SELECT count(DISTINCT descricao) FROM t) AS merchants, count(*) AS n,
                   count(*) - count(valor_brl) AS brl, count(*) - count(valor_usd) AS usd, count(*) - count(cotacao) AS rate,
                   count(*) - count(num_parcela) AS num, count(*) - count(total_parcelas) AS parts FROM t)
SELECT u.* FROM sizes, LATERAL (VALUES
  ('dim_data', 1, 'id_data', 'INTEGER', datas, 0), ('dim_data', 2, 'data', 'DATE', datas, 0), ('dim_data', 3, 'dia', 'INTEGER', datas, 0),
  ('dim_data', 4, 'mes', 'INTEGER', datas, 0), ('dim_data', 5, 'trimestre', 'INTEGER', datas, 0), ('dim_data', 6, 'ano', 'INTEGER', datas, 0),
  ('dim_data', 7, 'dia_semana', 'VARCHAR', datas, 0), ('dim_data', 8, 'nome_mes', 'VARCHAR', datas, 0),
  ('dim_titular', 1, 'id_titular', 'INTEGER', cards, 0), ('dim_titular', 2, 'nome_titular', 'VARCHAR', cards, 0),
  ('dim_titular', 3, 'final_cartao', 'VARCHAR', cards, 0),
  ('dim_categoria', 1, 'id_categoria', 'INTEGER', categories, 0), ('dim_categoria', 2, 'nome_categoria', 'VARCHAR', categories, 0),
  ('dim_estabelecimento', 1, 'id_estabelecimento', 'INTEGER', merchants, 0),
  ('dim_estabelecimento', 2, 'nome_estabelecimento', 'VARCHAR', merchants, 0),
  ('fato_transacao', 1, 'id_transacao', 'INTEGER', n, 0), ('fato_transacao', 2, 'id_data', 'INTEGER', n, 0),
  ('fato_transacao', 3, 'id_titular', 'INTEGER', n, 0), ('fato_transacao', 4, 'id_categoria', 'INTEGER', n, 0),
  ('fato_transacao', 5, 'id_estabelecimento', 'INTEGER', n, 0), ('fato_transacao', 6, 'valor_brl', 'NUMERIC(15,2)', n, brl),
  ('fato_transacao', 7, 'valor_usd', 'NUMERIC(15,2)', n, usd), ('fato_transacao', 8, 'cotacao', 'NUMERIC(10,4)', n, rate),
  ('fato_transacao', 9, 'parcela_texto', 'VARCHAR', n, 0), ('fato_transacao', 10, 'num_parcela', 'INTEGER', n, num),
  ('fato_transacao', 11, 'total_parcelas', 'INTEGER', n, parts), ('fato_transacao', 12, 'arquivo_origem', 'VARCHAR', n, 0)) u
""")

FACT_TRANSACTIONS_SQL = _with_t("""
SELECT data_compra, nome_titular, final_cartao, categoria, descricao, valor_brl, valor_usd, cotacao, parcela, num_parcela,
       total_parcelas, arquivo_origem FROM t
""")

CATEGORY_SHARE_SQL = _with_t("""
, c AS (SELECT categoria, count(*) AS n, sum(valor_brl) AS spent FROM t WHERE valor_brl > 0 GROUP BY categoria),
r AS (SELECT *, row_number() OVER (ORDER BY spent DESC, categoria) AS place FROM c)
SELECT place, categoria, n, spent,
       CASE WHEN place <= 8 THEN 100 * CAST(spent AS DOUBLE) / (SELECT CAST(sum(spent) AS DOUBLE) FROM r WHERE place <= 8) END
FROM r WHERE place <= 10
""")

MONTHLY_SERIES_SQL = _with_t("""
SELECT make_date(ano, mes, 1), left(nome_mes, 3) || '/' || right(CAST(ano AS VARCHAR), 2), sum(valor_brl) FILTER (WHERE valor_brl > 0),
       coalesce(sum(valor_brl) FILTER (WHERE valor_brl < 0), 0),
       CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DOUBLE) / count(*) FILTER (WHERE valor_brl > 0), count(*)
FROM t GROUP BY ano, mes, nome_mes
""")

SLICE_HOLDERS_SQL = _with_t(f"""
SELECT nome_titular, count(*), sum(valor_brl), {_MEAN} FROM t WHERE valor_brl > 0 GROUP BY nome_titular
""")


MONTH_REVISIONS_SQL = _with_t("""
SELECT mes_compra, mes_carga, linhas_novas, valor_novo,
       sum(linhas_novas) OVER w AS linhas_total, sum(valor_novo) OVER w AS valor_total
FROM (
  SELECT date_trunc('month', data_compra)::DATE AS mes_compra, date_trunc('month', em)::DATE AS mes_carga,
         count(*) AS linhas_novas, sum(coalesce(valor_brl, 0)) AS valor_novo
  FROM t JOIN (SELECT arquivo_origem, min(loaded_at) AS em FROM loaded_files GROUP BY 1) USING (arquivo_origem)
  GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY mes_compra ORDER BY mes_carga)
""")

ORACLE_SQL: dict[str, str] = {
    "fact_transactions": FACT_TRANSACTIONS_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "monthly_series": MONTHLY_SERIES_SQL,
    "slice_holders": SLICE_HOLDERS_SQL,
    "create_warehouse": CREATE_WAREHOUSE_SQL,
    "refund_purchase_match": REFUND_PURCHASE_MATCH_SQL,
    "international_cost": INTERNATIONAL_COST_SQL,
    "recurring_charges": RECURRING_CHARGES_SQL,
    "unusual_purchases": UNUSUAL_PURCHASES_SQL,
    "installment_forecast": INSTALLMENT_FORECAST_SQL,
    "late_installment_lines": LATE_INSTALLMENT_LINES_SQL,
    "merchant_spend_share_by_month": MERCHANT_SPEND_SHARE_BY_MONTH_SQL,
    "month_revisions": MONTH_REVISIONS_SQL,
    "missing_statements": MISSING_STATEMENTS_SQL,
    "account_balances": ACCOUNT_BALANCES_SQL,
    "clean_statements": CLEAN_STATEMENTS_SQL + "SELECT * FROM t",
    "top_categories": TOP_CATEGORIES_SQL,
    "spend_by_card": SPEND_BY_CARD_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "refunds": REFUNDS_SQL,
    "international_spend": INTERNATIONAL_SPEND_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "holder_comparison": HOLDER_COMPARISON_SQL,
    "check_duplicates": CHECK_DUPLICATES_SQL,
    "cleaning_rule_counts": CLEANING_RULE_COUNTS_SQL,
    "spend_by_holder_month": SPEND_BY_HOLDER_MONTH_SQL,
    "categories_by_holder": CATEGORIES_BY_HOLDER_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "installment_bands": INSTALLMENT_BANDS_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "slice_kpis": SLICE_KPIS_SQL,
    "slice_monthly": SLICE_MONTHLY_SQL,
    "slice_installments": SLICE_INSTALLMENTS_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "duplicate_fact_groups": DUPLICATE_FACT_GROUPS_SQL,
    "installment_plans": INSTALLMENT_PLANS_SQL,
    "merchant_category_suggest": MERCHANT_CATEGORY_SUGGEST_SQL,
    "check_uncategorized": CHECK_UNCATEGORIZED_SQL,
    "check_zero_amounts": CHECK_ZERO_AMOUNTS_SQL,
    "check_date_range": CHECK_DATE_RANGE_SQL,
    "check_source_files": CHECK_SOURCE_FILES_SQL,
    "check_min_purchase": CHECK_MIN_PURCHASE_SQL,
    "parse_purchase_dates": PARSE_PURCHASE_DATES_SQL,
    "normalize_amounts": NORMALIZE_AMOUNTS_SQL,
    "normalize_merchant": NORMALIZE_MERCHANT_SQL,
    "drop_blank_rows": DROP_BLANK_ROWS_SQL,
}
