SELECT address,
       trim(coalesce(address, ''), '+') AS bare,
       CASE WHEN strlen(bare) = 11 AND starts_with(bare, '1') THEN bare[2:] ELSE bare END AS number,
       CASE WHEN strlen(number) = 10 AND length(number) = 10
            THEN number[1:3] || '-' || number[4:6] || '-' || number[7:10]
            ELSE number END AS shown_sender
FROM (SELECT uncanonicalized_id AS address FROM handles UNION SELECT chat_identifier FROM chats UNION SELECT NULL)
