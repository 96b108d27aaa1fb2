SELECT unnest(['Patient', 'Encounter', 'Observation', 'Condition']) AS resource_type
