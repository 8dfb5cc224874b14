-- The archive's files of the four star tables, and whether each starts with its table's header.
WITH headers(table_name, names) AS (VALUES
    ('dim_produtos', ['produto_id', 'titulo', 'categoria', 'marca', 'preco', 'faixa_preco',
                      'avaliacao', 'estoque', 'status_estoque']),
    ('dim_clientes', ['cliente_id', 'nome_completo', 'idade', 'faixa_etaria', 'genero', 'cidade',
                      'estado', 'pais', 'empresa', 'departamento', 'cargo']),
    ('dim_calendario', ['data', 'ano', 'mes', 'nome_mes', 'ano_mes', 'trimestre', 'dia_semana',
                        'nome_dia', 'fim_de_semana']),
    ('fato_vendas', ['pedido_id', 'data_pedido', 'cliente_id', 'produto_id', 'quantidade',
                     'preco_unit', 'desconto_pct', 'valor_bruto', 'valor_desconto',
                     'valor_liquido'])
)
SELECT file_id, table_name, content,
       regexp_extract(content, '^\x{FEFF}?([^\r\n]*)', 1) = array_to_string(names, ',') AS accepted
FROM headers LEFT JOIN csv_exports USING (table_name)
