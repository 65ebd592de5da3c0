-- Each snapshot once, with the best price, size and depth of each ladder.
SELECT
    * EXCLUDE (bids, asks),
    CASE WHEN len(bids[1]) >= 2 THEN bids[1][1] END AS best_bid, bids[1][2] AS bid_size,
    CASE WHEN len(asks[1]) >= 2 THEN asks[1][1] END AS best_ask, asks[1][2] AS ask_size,
    len(bids)::INT AS bid_levels, len(asks)::INT AS ask_levels
FROM {{parsed_books}}
