"""Business reports on partners, the contract portfolio and customers."""
