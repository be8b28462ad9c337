-- uses: _named_leads
-- Every lead newest first with member names (DuckDB).
SELECT row_number() OVER (ORDER BY createdAt DESC, id COLLATE "C") AS rank, id, customerName, stage, createdAt,
       repName, sourceName, stage IN ('new','consult','quote') AS isOpen
FROM _named_leads
