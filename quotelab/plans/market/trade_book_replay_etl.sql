WITH replay_trades AS (SELECT *, struct_pack(exchange, symbol, session_date) AS session FROM {{distinct_trades}}),
replay_books AS (SELECT *, struct_pack(exchange, symbol, session_date) AS session FROM {{book_tops}})
SELECT session.exchange, session.symbol, * EXCLUDE (session) FROM {{replay_rows}}
