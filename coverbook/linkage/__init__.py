"""Record linkage without a shared join key: misspelt partner names, renewals and customers with corrupted ids."""
