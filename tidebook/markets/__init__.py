"""Token prices, liquidity pools and lending yields."""
