-- What a well-formed authority looks like: no brackets, or one pair around an IP literal.
WITH pieces AS (
    SELECT '[^\[\]⁇⁈⁉℀℁℅℆⩴︓︖﹕﹖﹟﹫＃／：？＠' AS plain,
           '[0-9A-Fa-f]{1,4}' AS h16,
           '(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])' AS octet,
           '(H:){6}L|::(H:){5}L|(H)?::(H:){4}L|((H:)?H)?::(H:){3}L|((H:){0,2}H)?::(H:){2}L'
               || '|((H:){0,3}H)?::H:L|((H:){0,4}H)?::L|((H:){0,5}H)?::H|((H:){0,6}H)?::' AS ipv6,
           '[vV][0-9A-Fa-f]+\.[A-Za-z0-9._~!$&''()*+,;=:-]+' AS future
)
SELECT plain || ']*|(' || plain || ']*@)?\[('
           || replace(replace(replace(ipv6, 'L', '(H:H|(O\.){3}O)'), 'H', h16), 'O', octet)
           || '|' || future || ')\](:' || plain || '@]*)?' AS well_formed
FROM pieces
