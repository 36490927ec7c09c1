"""The `data_source` labels that record a fact's provenance."""

PRICE_FEED = "CoinGecko"
ON_CHAIN = "Blockfrost/CoinGecko"
TVL_VENDOR = "DefiLlama"
MANUAL = "Manual"
ESTIMATED = "Estimated"
CALCULATED = "Internal Calculation"
