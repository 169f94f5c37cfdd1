"""The warehouse models as DataFrame plans: staging, premium rules, dimensions, facts and marts."""
