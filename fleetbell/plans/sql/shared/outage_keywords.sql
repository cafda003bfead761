SELECT unnest(['interrupted', 'electricity supply', 'water supply']) AS keyword
